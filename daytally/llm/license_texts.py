"""Full texts of common licences, by SPDX identifier: SHA-256 of the canonical form, with and without the usual titles."""

from __future__ import annotations

FULL_TEXTS = {
    "Apache-2.0": [
        "3640c279ea16f4bb672d040d682fc265808aa609e1e50401c1bbe9d7433c2daf",
        "3ec46ded3f49592c91d1f23aa76a33ce357939ba2b55a7f6654575811800b24d",
        "889929b7e204aada00b267fdf5690ab01c82d36d950da2a18aab4e56a2f65cc1",
        "97ddce69130f7b44255fa6a2c4ceacf894317b6ba09d19744263eb594ccf9241",
    ],
    "BSD-2-Clause": [
        "032f33a9fad178d38ba062bc5f6e47fde5eb48f13d4c8895fe1360e806c83a69",
        "0cf81b3c5aff944fa45f579e56d005527fcda154582512954cd1110af3bf24f4",
        "117fa84a7ffb2cb3a2ba7d18dd284e7283b034d6fb6c6419721ee4e28b5306fe",
        "1a346ec500e0e2a3b0635130743cb752397c1ab0a453dea1a45bea5bc6eaa44a",
        "1d9bf53e362cd41e62a1d922d2efde16a95fc52b7f8a3be9bf871b5cabc6fb45",
        "1e519f8916dca74c89371617f4339d40a4ed3bb71e801c14aa72e8071bafaf81",
        "239190ee903aca2851ccd5099cd7954d026d60f9b9f98e391ca652499c6aaae1",
        "23d7258e25bd67982ccec4b5bfc05631a20f8ee5bd5fe7eb70694c100aae88d2",
        "2745cc0a63b844cf79449cfeb9dbecb681f38d964a1341225821c2b2e836d0d0",
        "2aee172cae964500d9b285ac7fad8f76fb58d340d672cb1eee8d4203773bc998",
        "33903615089fdb3ab02696d1bd92eb9580c2c7a0e0c8714aa95b0dfc1dcdb89c",
        "39a218d326b053017477f11ba35cee9d26fdac59f5656824e14e35aad6ac5ace",
        "39bf1f2d26ae8c366dc83591039be7f0d61a26df3e0791f80c2e7dea787c89cb",
        "4154dea462a6e4759be1b83221c481ee117d9435fd9c8400c651acea7e12e204",
        "4383e33424fc6aa46640f80aec019015d6f40e9da46cef735cb4c8a917c63da1",
        "447686a56472ea2e9713ca89034ee666e6646bd1a33eba38690cb875708663e2",
        "5151319f99abfc15f9a1aab05c799faf3b0e5715fac5a5812b9d3566ae984374",
        "6091119410d6d441128c7514a97969723030816ec99a6b3939b6c4dfbe349d7e",
        "6a5d49c15e02e9e94957d78177d86e8631be9a19549a7cfd2e8c3be2699f00b9",
        "6b5d123c4e3497cba88844d845ccce94cdc9289a67dc4f061541c717d83fd85c",
        "6cc862c1f361bc6eecca63caf3b4ec6670825d4917e73700c8557ea444b19e48",
        "6e7a812c94c21565e57090a9d12200f36dbcf7537bf22ee860a7c3bc8a112122",
        "7be8178e4e9d0dea6ff4b04bd52bd086d7ea8386a5a6e09760df916bae5d42d2",
        "7e45f8f79ca20d9ea38c96d66f315822c707f6ef57e552e9baeac43d60aa3e81",
        "85b4e5f84a49be2c956e295ef3eb7be6d41833526b71640c432e94bc4157f8b7",
        "85c46767b6234227cebe127f5c22b9ede02ee48dda5f148ccefe8432c4d93221",
        "8834af0c73ed33b37877c9802e794cc5ada000b26e9d35a3bc44759cb74087a7",
        "8b719d5dd6589c2eca021359760d89e7419885e6abfc6bd6dcefd840675cf625",
        "8e4073440525ef3726621a449b59ed692cd3b40e4a87a3096d17b0fafdb7080a",
        "982589ab4ef486a958cd7491482ccd8c49f9642dbec1ec15dc8c42fb34e1be4f",
        "986c3c3199a93b916c8f2e0aeed57819bcbdcb2cd9d99902dcc9d74b53f93a74",
        "a22a1b1fd2de7816d322e7e5704778af52b1861158deb8a3cc441af54046dc0f",
        "a56fee4b2f66331ed54da4950ef9c9391453fd1490b4d8ea202bc29683bcbd30",
        "a915c0cb44b89d5aa65196f782a049c1dde5300ab02830c6939616406d8925ab",
        "afa7bfffaa63fb2ad2299603c973b05422c1c2c7c3bb949589c2b6e53a76f2f4",
        "b02d799e391838a73a0ccc75692ba88eafccab18abbd5f907e855d22048655d4",
        "b070fd5d70d88d2dc201bf62e27cd5c1a36261a7b51912e5e4f044a2081fc2be",
        "b265945940ccdc41492a8c56728fe75bfaf767b67d176e33b2649c7dcf426893",
        "bc1e385eb5d19c6613b84fb0a516cbaef80caefb192cf62a0c520c07f0fcab07",
        "d7857e6e10520dd08f492ed937fc0036b8029d3410e390e58f7e30f726ed1b28",
        "de57375c814e70e786248ba1fceb30162dda44f473a4d05d2bc673d0bb2dccd3",
        "dfb735646da984cb814b2aab18aef097d6e575950073bd82353f618e44014642",
        "e36c57c376f1fac8945922863988e22c5e7460394aeb78fafeceef531dac4870",
        "e74f02edf06350e22d771b60d0580c53e28783fd12eda06abd03dab1348bc9d9",
        "e90608a663ae638023eb95a6ae359f7b6b865e6237fa832c48500c4e1af035b9",
        "ea8020f7414e77e9f71517ab4ea256ff1763e1dbc53d4e41bcf6b8f0f941548f",
        "eddcfdfb771f61c172f95c7ecd254d9c71d0a17a25bd31d82a815e6dfed10825",
        "f660a20fd170fe8b6282213c3411227a553f1451ee95bd49ed6ca3abe7045314",
        "f9c0de945db946a0b06e8587a80b1b35b3f3e48a0f63cb64860eb4e433d32c7b",
    ],
    "BSD-3-Clause": [
        "002ce4b8f1abc08327f935f87bf49584f7fc46fe8139a530cb4ce445fad613c6",
        "06ad45966a561f59829f3496a1ae5a8531e12bb8891f87d10370de9e97beb789",
        "0e2e958e2360d4cc27ce066bd17b6a4b32f5bf248e9b608ca4c4fe7dab5e5827",
        "0fbd7c43c4bb3e398d262b8e39f58ee0a8709a2b3b6b4bee4e033b3d5755f58d",
        "142666e76acd010e85adac3949429f5186cabe996fe4956e4d367280c60e49bc",
        "1a75abb4ee780a9fc2f0197ba37420df5b7cfb3cba73375eed75766d7fba76a8",
        "214aa9c28152d6d77e6bebfb4a7511e677f65fdaf94b0fe9c0bb580e0eaf8997",
        "2197427e156dd704210ae726a3807f7deae35bc31d7243168c575348f6a5419b",
        "27a2e1e89e7112620faea164ab107b2aa62736c29f8447674a19f27a4b44d972",
        "2a4386d4ecdb97d143f06b73903fc9ff8f6c02d18e34a454e12468669d45c531",
        "31a26d671b7446caa176a10041c51b2ef8dc908f38b76c0855b5829b9aafd7b2",
        "326c317935b3409d9750fd4ad5326ce15c9b75d313b4baf2cb9ff54accf8d903",
        "38179ecc3ca3c1dd60ace5f52e57b91b7a039d3cf05128eac5ce99cace8b09c6",
        "4241a91ed59fdc8d1c20d065984925429610744add02cce3becf94e4e83c49f9",
        "4ad12a1da7d538c3e767cf5d790fee98c76c37b714d904f713c97492566db3e8",
        "52c8e1f1387429e4ac2e46a159e2b2d17320de20b05dce03cbd7a7cf9be73702",
        "53075742228962c7ea381b8242c64602fa32e7b8f52facb6d13ee4f9c596ddfa",
        "5779e3f243fbc352fd1b04796edd0a850516d8a07974dff1a52a9b2f8ec136e4",
        "5a60fba424323259903b1153469959256285361ac5d72fe38d13e239145b950a",
        "5a6e7ec0b1ac1e224277a8a6d5cd7691ea38298b0308b87a7a2e539d020ed1e0",
        "67e1d2ba8130577dff2853cf12d8539420a4ff6ea3f278e4f0a68094fb3572a5",
        "6879a2e5a31cfbe41662378bd0e807b54603e40ba10bfbeb55484d803ae67da2",
        "6cddf125e768fd22792a5dd0e616af6ff587ddb7333568bb9066275dba8ba018",
        "6e9e1528f1ff7144c6797b057b28dc63c8292c24e334e58f989dabf9ff7155ae",
        "6f922c6cb2a22faa1c3d9be59103bf5dc2942321f1c76cc3b6f0772aa184826c",
        "73a15ef51d0f74bce7fc4d1287b8d8a639c37581de7f63863957aea115dca7da",
        "7bb2a58f1a2613692218c36c4b52e004c6b230ce814c88d01ee7692bc36b3431",
        "854568b79b1aef3448778840acba2619dd097822adfb2669442890dae775cfb4",
        "85a253fdca75357d8f16143d242204d0c291650df54bf470a94c229f0d848c65",
        "8ec96ac102a1a4e8a51586c5069c7bbf5b233cd4fd6c2e01ef2e376f9fbace63",
        "9482f7b6ea80bbe6552d4589afdda231aeaa515b1a929ae733960f5a7b6fc7cd",
        "94a0a44b170114affb7b3975c6987906dca819b6cbd93510aa70be57345a1e3f",
        "9b83d3dee0616d07b82a272dd9bf5134a9f402b750f5ee6188458073b0a32ff2",
        "9f40e6395e2934575d50675eb261b68735fca1f201c1c205a7aa6e689615d06c",
        "ade2dfd028b455de2887bfefe07c64d663d7b9ab448b9fe5c1045465b37dee8c",
        "afc81ee99a150bf9ad976d1b4b3bae3ec8fb30e82c7f9ec18d0048b070d2ebc8",
        "b6ab7953b6c80a72261014244324a70663f1807fa212f52461b24c95eb16b4a9",
        "cc3432eb2f19bb6fe96706bad75b6fce1039db64fb70486899bf6425dea4d9cb",
        "cc65957a28f15bbcef5b0c23770aae3bd8462cb25904250f77a812ab3b2efe15",
        "ceb36b0173297578925e297a5e163a7f0f988327f28c8eb9654153d4354b2598",
        "d18a9cf83a168e0fb64a5d254735362137270d0a1260161abd56a7a28c5933cb",
        "d1ecc0a46c23dad7f9e13b19b877e5be7ec9d2b9bb05a2dfde2e47be83438590",
        "d6c1bdb707016c9c12563fcf3fa72e963c5057e8220a55f41d1006a0fe419a26",
        "d71b26459af241c9e1dfd46f88409f2f7b7747d3f0263d13b23f41dc4deb0f84",
        "e4d34334d1e19820930122c7816c18f12fa68d9d4a2a6d91f53e4567cdb02167",
        "e612af111b0f62aac3e107973cd804ade8a118ba3c7034d6824ebdce9852ba2e",
        "e8915c8886dab830cc83aff7ccd3b0f523d245351c77027a6f5d0dd8d25b9f56",
        "f94931e221f919e6cec5ca99e0ea7da1912b2c7d805cdaee8baf508c248bc1af",
    ],
    "CC-BY-SA-4.0": [
        "c6fb829536c46c58a6961b42cf455cdc27127cc5e688afc59afba3f6d865d794",
    ],
    "CC0-1.0": [
        "5ac4025c373e3a212ed95c25d434dce558f635f3a424957484d966718da265c7",
    ],
    "GPL-2.0-only": [
        "34631ea8b58da63316eb2832f345279ff4410de439d52c074fad786f9686961a",
        "47e36ffd0ce302c0789ee1db984080b698fc38fbd0980fc1f223b548a1b1b8fc",
        "7db574339dfe5c94eb15f86c68fd6676757c5f67cd8cb26994707af8a115bbda",
        "bf02f4382b42da243de98247575cfbf029468a451f69b8af6a380d4e072dbd63",
        "ece8c7f3cc4de5ea65585a556f2370f9eed6cba2e1119e6f253bb9fb78610702",
        "edc3781e9006e4689a7a5e392bc6f48265186bff38e5e17a2ebb744525166f0a",
    ],
    "GPL-3.0-only": [
        "a6140306abb915a696aadea43fc9453cc9215fb9daad5cdab05563fcfa2e7c1a",
        "a948a64d9e4030dec1f360f1cd45c9f1cec24758efbb6f802391b05530301fd4",
        "ffdcc37b99a06bb68515417f8f42c71282f807983297066290293a4fd37a2ca5",
    ],
    "ISC": [
        "0b40e27a164692ba210ad55f2c161d9882d13b68637a3a855dcc27b0eefecc0e",
        "217da0747cec63a2e734185db11cbaa819bcd9e5b83cd12f812128fffe66e26a",
        "23651ce8a73abaa8fad9143faad3fca843b5de6baf345008f65c453ea5685fb1",
        "2b614fb2c18253fb7c1d5d24276593e12d81b854b5e79442a26885adc7ddc0c0",
        "40e6eb51c3b409d93549806b55b249c261dab149d19b56cc163624f39a08b1db",
        "5456fff23cf44064ff54d9d973cf8a7204e2788759d3d01ba3de38afc4515eee",
        "88b7717fcdd81146db5806f169a2882599b1b6575d65b88971edaa913b7dbfa4",
        "c372ed4ac57c4fe92983143d1c292c964b7eab9f9836fcdb124c2bc0c9e83940",
        "f172f90a892d869d5d840d5f4363218a9b21bdb1bd3925ba9c752d1660134fee",
        "f26fdfe23444812e584b691805a70612d9b92b91ea7e51d4d69020d32c25bb30",
    ],
    "LGPL-2.1-only": [
        "3a4b03d38a656ff0c546d56323a1cf59d0eac8853f8608ef8fe3a1601272a9ce",
        "5df74caaca78cfce014f7402e752330541c75dc9cb0e7e03a24c3b258d418bae",
        "cc4867f3d8c2039a93140b76e41ed00f7a1f6a2c97f424ff296071985f99ead4",
        "ec7f677e2193ee8f57de7cb3af2087e07b93cf1063f4746dfc93354c09ee553f",
    ],
    "LGPL-3.0-only": [
        "7ef00c0f04342b412618efeb142f653376848227b4ea96525e424f34ac7ef75d",
    ],
    "MIT": [
        "0ae6a1449c55564f09306c58e84bcf7429809a582562aa93352d4acfec8c67cf",
        "0cf21bdfd1964a97a8615e128534845826afbc887edc95aa5c925cbf64386b5c",
        "35a446201226de6b27cfb7106d0f6c697f63bfeac2913dcf89024911e66ef164",
        "3b5fb3ad1c8ac1d40e9d93f07d4f2557aeedbf08ff9a23c93d84218a980c71c1",
        "6733127d88b7d3bd59c42da120690dbdff1e658acf3fa3e2448092079ad6999a",
        "6ad3654379e72bbdf8478d5c90fb1e2525aba033fbe675e0ef2248aac67c0f6f",
        "6c833965e9ca4cf8095655005226f24fe8bf7b1605dbe513204837a7371fa127",
        "7c3366b22b9f0d6a198b2c29bd1c4b663b2d55eacbd066146e5476c4b8ff1ce4",
        "8b888188dde1c5ca611ee500dbfd06ffc57bff06b6b83f944e96ab2fd5f8ac90",
        "9442468119598f99e700d7624c8d2e9a5baa2f9b8a3e910d112dbcade35562ac",
        "9f77df970d8444abfa66556ba1b51622b8613f5afee4f1b66b1f0bb7af774ecb",
        "b04f06427c29d2ce6e0a1ef9d925fed4ed577291c94111db41b3bc85abae21de",
        "b570aacb4a9b4ab7aa9fa337eff7539c7fc877a6d1c7a780ea5bebbb38c56e42",
        "b830152ff14b84663b57fb0b0c196a2a1daa386102b7102e5c0b86825a747dee",
    ],
    "MPL-2.0": [
        "cb454a1721984bbccad2b8e9d76dfdedd3c783fae60c723f447bbb4805e60ecb",
    ],
    "OFL-1.1": [
        "1a2cd55d79341208516d1545b54684e1947558f85cb4a24986bb5d76bfd3e0e7",
    ],
}
